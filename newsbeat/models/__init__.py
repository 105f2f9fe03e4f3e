"""Models trained on the archive to generalise beyond a fixed list of terms."""
