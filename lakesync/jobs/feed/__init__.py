"""Jobs for the row-level change feed of the customer source."""
