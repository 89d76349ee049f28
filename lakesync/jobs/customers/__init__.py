"""Jobs for the customer table and its soft-delete target."""
