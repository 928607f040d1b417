-- One file's instruction.
SELECT id, replay FROM replay_tracker WHERE id = '/logs/gateway/edge-00/access.log'
