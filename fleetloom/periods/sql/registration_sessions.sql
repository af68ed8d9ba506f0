-- uses: duty_sessions, vehicle_positions, vehicle_legs
SELECT organization_id, vehicle_id, registered_at, deregistered_at,
       (SELECT count(*) FROM vehicle_positions AS seen
        WHERE seen.organization_id = duty.organization_id AND seen.vehicle_id = duty.vehicle_id
          AND registered_at <= updated_at AND updated_at < session_end) AS position_count,
       (SELECT coalesce(sum(distance_km), 0) FROM vehicle_legs AS leg
        WHERE leg.organization_id = duty.organization_id AND leg.vehicle_id = duty.vehicle_id
          AND registered_at <= from_at AND to_at < session_end) AS distance_km
FROM duty_sessions AS duty
