SELECT * FROM clean WHERE medal = 'Gold'
