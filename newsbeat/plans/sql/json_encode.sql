SELECT _id, value FROM encoded_articles
