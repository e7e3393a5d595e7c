"""Readers for delivered files: zip archives of CSV members, shapefile sets,
GeoJSON site files and allocation workbooks.

Each file is decoded by one task (archives and shapefiles are not
splittable); parallelism comes from the number of files, and the decoded
rows are ordinary DataFrames from then on.
"""
