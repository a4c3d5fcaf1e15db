"""Named jobs: each reads the event tables from a folder and returns a DataFrame."""
