"""Ticket sources and sinks: landing directories, stored tables and the catalog."""
