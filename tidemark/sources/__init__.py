"""Readers and writers for collections, stored tables and the SQL database."""
