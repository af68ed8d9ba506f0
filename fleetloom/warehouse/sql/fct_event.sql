-- uses: owned_events, dim_entity
SELECT owned_events.* EXCLUDE (origin) FROM owned_events JOIN dim_entity USING (entity_id)
