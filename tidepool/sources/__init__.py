"""Readers and writers: the raw lake of JSON Lines objects and catalog tables."""
