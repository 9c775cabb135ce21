SELECT tournament_id, match_seq,
       sha256('metagame' || player1) AS player1, score1,
       sha256('metagame' || player2) AS player2, score2,
       sha256('metagame' || winner) AS winner
FROM matches
