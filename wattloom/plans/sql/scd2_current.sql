SELECT * FROM reference_generators_scd2 WHERE effective_to = TIMESTAMP '9999-12-31'
