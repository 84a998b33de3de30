"""Feed readers, the versioned table store of the layers, and catalog registration."""
