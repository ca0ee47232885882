-- A persisted lease version reads back as the input table.
SELECT * FROM leases
