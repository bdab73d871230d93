"""Data quality and consistency checks for landed files, bronze deliveries and the generator history."""
