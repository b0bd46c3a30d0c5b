SELECT * FROM athlete_events ANTI JOIN latest_messages USING (id, games, event)
UNION ALL
SELECT * EXCLUDE (message_id, sent_at, change_kind)
FROM latest_messages
WHERE change_kind <> 'withdraw'
