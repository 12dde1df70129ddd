from marlstone.cli import main

main()
