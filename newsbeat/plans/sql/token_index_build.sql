SELECT * FROM token_postings
