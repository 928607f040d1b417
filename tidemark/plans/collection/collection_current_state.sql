-- Each document's highest version; the feed wins ties, then the greatest shard.
SELECT * EXCLUDE (from_feed)
FROM (SELECT *, false AS from_feed FROM log_docs UNION ALL SELECT *, true FROM doc_changes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC, from_feed DESC, shard DESC) = 1
