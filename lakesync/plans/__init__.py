"""Plans that apply operators to stored tables in steps that are safe to interrupt and rerun."""
