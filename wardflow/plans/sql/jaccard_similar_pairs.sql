-- The pairs that overlap by at least half.
-- uses: jaccard_all_pairs
SELECT * FROM jaccard_all_pairs WHERE similarity >= 0.5
