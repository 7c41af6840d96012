"""Process cluster logs, which arrive as base64 chunks split at arbitrary byte offsets."""
