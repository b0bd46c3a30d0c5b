SELECT * EXCLUDE (sent_at, change_kind) FROM latest_messages WHERE change_kind <> 'withdraw'
