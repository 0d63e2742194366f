SELECT * FROM ($linked_games) WHERE similarity >= 0.7
