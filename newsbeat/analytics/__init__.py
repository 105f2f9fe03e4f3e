"""Reports on articles, relevance verdicts and message logs."""
