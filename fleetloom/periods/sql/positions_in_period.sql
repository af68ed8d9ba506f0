-- uses: period_spans, vehicle_positions
SELECT period_id, organization_id, vehicle_id, updated_at, lat, lng
FROM period_spans
JOIN vehicle_positions USING (organization_id)
WHERE period_start <= updated_at AND updated_at < period_end
