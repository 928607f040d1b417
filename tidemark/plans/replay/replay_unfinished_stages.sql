-- The files with an unfinished or unset flag.
SELECT id, replay, coalesce(indexing IN ('0', ''), true) AS indexing_due,
       coalesce(persistence IN ('0', ''), true) AS persistence_due,
       (indexing IN ('0', '') OR persistence IN ('0', '')) IS NOT TRUE AS unset_only
FROM replay_tracker
WHERE indexing_due OR persistence_due
