SELECT * EXCLUDE (attributes, in_first_snapshot) FROM snapshot_versions
