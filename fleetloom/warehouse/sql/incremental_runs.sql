-- Each run with the mark it starts from: the newest event that the runs before it have seen.
-- uses: owned_events
SELECT run_no, (SELECT max(updated_at) FROM owned_events WHERE origin.batch_no < run_no) AS mark
FROM range(1, 4) AS runs(run_no)
