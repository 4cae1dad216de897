from tarnmill.cli import main

main()
