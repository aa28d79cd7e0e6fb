SELECT
    feed, entity_id, opened_at, updated_at AS valid_from, valid_to, source_file,
    md5(entity_id || '-' || opened_at || '-' || {{key_part updated_at}}) AS version_id
FROM entity_versions
