"""Jobs for claims, claim classifications and their hard-delete staging tables."""
