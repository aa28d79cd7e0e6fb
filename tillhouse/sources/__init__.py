"""Source feeds: schemas, document readers and record parsing."""
