WITH traffic(label_kind, traffic_label) AS (
    SELECT 'country', geonetwork_country FROM web_sessions
    UNION ALL SELECT 'channel', channel FROM session_channels
), known(kind, spelling) AS (
    SELECT 'country', country FROM geo_networks UNION SELECT 'channel', channel FROM channels
)
SELECT label_kind, traffic_label, count(*) AS row_count,
       (SELECT min(spelling) FROM known
        WHERE kind = label_kind
          AND nfc_normalize(lower(trim(spelling, ' ')))
              = nfc_normalize(lower(trim(traffic_label, ' ')))) AS suggested_label
FROM traffic ANTI JOIN known ON kind = label_kind AND spelling = traffic_label
WHERE traffic_label IS NOT NULL
GROUP BY label_kind, traffic_label
