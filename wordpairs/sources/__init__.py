"""Readers and writers for corpus files, stop lists, stage directories, stored tables and scratch space."""
