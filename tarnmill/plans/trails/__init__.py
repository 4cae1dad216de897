"""Trail geometries, lengths, extents and networks from Parquet points, GeoJSON and WKT."""
