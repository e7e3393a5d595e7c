"""Writers: GeoJSON feature layers, versioned snapshot tables, the history file."""
