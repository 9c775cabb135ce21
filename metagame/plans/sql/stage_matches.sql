SELECT tournament_id, match_seq, player1, score1, player2, score2, winner FROM matches
