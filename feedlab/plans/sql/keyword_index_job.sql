WITH wl AS (SELECT chat FROM word_log WHERE chat IS NOT NULL)
SELECT chat, count(*) AS chatcount FROM wl GROUP BY chat
