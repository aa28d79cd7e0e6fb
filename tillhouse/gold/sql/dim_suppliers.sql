SELECT
    md5({{key_part supplier_id}}) AS supplier_key, supplier_id, supplier_name,
    concat_ws(' | ', {{id contact_name}}, email, phone) AS contact_information,
    payment_terms, supplier_type
FROM silver_suppliers
