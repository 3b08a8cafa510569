"""Read input tables and publish results atomically, so that readers never see partial output."""
