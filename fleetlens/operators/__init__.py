"""DataFrame -> DataFrame operators of the fleet health jobs."""
