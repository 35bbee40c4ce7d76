"""Readers and writers: CSV snapshots, workbooks, stored pages, storage layers."""
