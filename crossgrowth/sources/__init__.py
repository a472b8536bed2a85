"""Input schemas, readers and loaders."""
