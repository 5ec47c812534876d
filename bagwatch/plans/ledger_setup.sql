-- Every ledger row as stored.
SELECT * FROM fixity_records
