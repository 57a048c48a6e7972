-- Both directions of every link.
-- uses: latest_event_per_code
SELECT 'patient' AS src_kind, subject_id::VARCHAR AS src_key, kind AS dst_kind, code AS dst_key,
       event_time, detail
FROM latest_event_per_code
UNION ALL
SELECT kind, code, 'patient', subject_id::VARCHAR, event_time, detail FROM latest_event_per_code
