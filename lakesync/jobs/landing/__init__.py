"""Jobs that process the raw lines delivered to the landing directory by branch offices."""
