"""The named jobs. Each takes the session and the folder holding the input tables."""
