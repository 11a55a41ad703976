WITH wl AS (SELECT chat FROM word_log WHERE chat IS NOT NULL), c AS (SELECT chat, count(*) AS chatcount FROM wl GROUP BY chat)
SELECT CAST(row_number() OVER (ORDER BY chatcount DESC, chat COLLATE "binary" ASC) AS INTEGER) AS rank, chat, chatcount FROM c
ORDER BY chatcount DESC, chat COLLATE "binary" ASC LIMIT 20
