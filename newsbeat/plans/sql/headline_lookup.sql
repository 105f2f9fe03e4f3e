SELECT _id, headline['main'] AS head_main FROM articles
