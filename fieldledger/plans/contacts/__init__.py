"""Batch jobs for addresses, contacts, customers, and the master list that stores them per job."""
