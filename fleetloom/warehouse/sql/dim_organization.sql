SELECT organization_id FROM raw_data GROUP BY organization_id
