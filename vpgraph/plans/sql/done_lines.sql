-- The done-list lines as stored.
SELECT value FROM done_preds
