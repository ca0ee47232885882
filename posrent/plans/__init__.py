"""Whole runs composed from the operators: the nightly sync, the monthly reports and replays."""
