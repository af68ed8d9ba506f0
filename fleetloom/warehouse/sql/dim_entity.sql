SELECT DISTINCT id AS entity_id, on_entity AS entity_type FROM raw_data
