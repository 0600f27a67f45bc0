"""Readers and writers of the raw daily files and the partitioned lake."""
