"""Command-line interface: generic table commands and the ``job`` command for built-in jobs."""
