-- track_stats rows of the single snapshot at 2026-04-30 00:00 UTC.
SELECT * FROM (
{include:track_stats_snapshots}
) WHERE event_timestamp = TIMESTAMPTZ '2026-04-30 00:00:00+00'
