-- uses: current_versions

s AS (SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT) AS delay_seconds FROM subs)
SELECT r.event_id, r.party_id, r.submitted_at, r.received_at, r.delay_seconds,
  (SELECT count(*) FROM subs o WHERE o.party_id = r.party_id AND o.submitted_at > r.submitted_at AND o.received_at < r.received_at) AS overtaken
FROM s r WHERE epoch_us(r.received_at) - epoch_us(r.submitted_at) > 3600000000
