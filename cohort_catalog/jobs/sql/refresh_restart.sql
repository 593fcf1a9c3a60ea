SELECT id, ll_nr, variant_id
FROM release_facts JOIN latest USING (release) JOIN verdicts USING (release)
WHERE status = 'published'
