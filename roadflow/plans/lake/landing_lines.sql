-- The messages that the lake writer stores in a dated folder.
-- uses: verdicts
SELECT folder, payload FROM verdicts WHERE lands
