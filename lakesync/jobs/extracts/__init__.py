"""Jobs for the archive of daily customer extracts."""
