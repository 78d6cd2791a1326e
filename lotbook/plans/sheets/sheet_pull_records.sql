-- uses: pull_cells
SELECT * EXCLUDE (fetched_at) FROM pull_cells
