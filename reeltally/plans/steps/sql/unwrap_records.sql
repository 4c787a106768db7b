-- uses: landed_cells
SELECT * FROM landed_cells WHERE snapshot_id IS NOT NULL
