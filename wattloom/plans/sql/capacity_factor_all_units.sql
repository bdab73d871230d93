SELECT * FROM unit_energy
