-- Ids held by two or more rows: copies, distinct versions, largest retweet count.
SELECT id,
       count(*) AS copies,
       count(DISTINCT {'text': text, 'created_at': created_at, 'retweet_count': retweet_count,
                       'favorite_count': favorite_count, 'source': source, 'geo': geo, 'user': "user"}) AS versions,
       max(retweet_count) AS max_retweet_count
FROM statuses
GROUP BY id
HAVING count(*) >= 2
