"""Reading landed logs, loading them into clean typed logs, and wire codecs."""
