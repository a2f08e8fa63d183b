"""Storage for indexes, catalogs and backups on plain Parquet.

All use the same commit protocol: write data to new, unique paths, then publish it with one small commit
file. Nothing is overwritten or deleted, so an interrupted job leaves the last commit readable.
"""
